SELECT patient_id, main_prod, 1::DOUBLE AS num_0, a AS num_1, b AS num_2, c AS num_3,
    a * a AS num_4, a * b AS num_5, a * c AS num_6, b * b AS num_7, b * c AS num_8, c * c AS num_9
FROM (SELECT *, age_num::DOUBLE AS a, count_prods_num::DOUBLE AS b, freq_use_ord::DOUBLE AS c FROM patient_profiles)
