SELECT treatment_id,
    if(1 IN (bin_prod_marijuana, bin_prod_hash), 1, 0) AS bin_use_cannabis,
    if(1 IN (bin_prod_heroin, bin_prod_methadone, bin_prod_buprenorphine, bin_prod_fentanyl), 1, 0) AS bin_use_opiates,
    bin_prod_powder_cocaine, bin_prod_crack,
    if(1 IN (bin_prod_powder_cocaine, bin_prod_crack), 1, 0) AS new_bin_prod_crack,
    bin_is_ambulatory AS bin_outpatient
FROM treatments
