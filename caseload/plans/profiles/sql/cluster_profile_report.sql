WITH clusters AS (
    SELECT main_prod, row_number() OVER (ORDER BY count(*) DESC, main_prod)::INT AS cluster_no, [
        ('Groupement', '(N)', count(*)),
        ('Groupement', '(%)', count(*) / sum(count(*)) OVER ()),
        ('Sexe', 'Homme/Femme', avg(sex_bin)),
        ('Age', 'Max', max(age_num)),
        ('Age', '75%', quantile_cont(age_num, 0.75)),
        ('Age', '50%', quantile_cont(age_num, 0.5)),
        ('Age', '25%', quantile_cont(age_num, 0.25)),
        ('Age', 'Min', min(age_num)),
        ('Age', 'Moyenne', avg(age_num)),
        ('Age', 'Ecart type', stddev_samp(age_num)),
        ('Education', 'Niveau', avg(education_level_ord)),
        ('Consommation', 'Nb de produits', avg(count_prods_num)),
        ('Consommation', 'Fréquence', avg(freq_use_ord)),
        ('Vit (avec)', 'alone', avg(lvn_with_whom_alone)),
        ('Vit (avec)', 'partner', avg(lvn_with_whom_partner)),
        ('Vit (avec)', 'parents', avg(lvn_with_whom_parents)),
        ('Vit (avec)', 'others', avg(lvn_with_whom_others)),
        ('Vit (où)', 'home', avg(lvn_where_home)),
        ('Vit (où)', 'changing', avg(lvn_where_changing)),
        ('Vit (où)', 'street', avg(lvn_where_street)),
        ('Vit (où)', 'institution', avg(lvn_where_institution)),
        ('Travail (revenu)', 'wage', avg(income_wage)),
        ('Travail (revenu)', 'benefit', avg(income_benefit)),
        ('Travail (revenu)', 'welfare', avg(income_welfare)),
        ('Travail (revenu)', 'none', avg(income_none)),
        ('Travail (occupation)', 'employed', avg(labour_employed)),
        ('Travail (occupation)', 'jobless', avg(labour_jobless)),
        ('Travail (occupation)', 'inactive', avg(labour_inactive))
    ]::STRUCT(section VARCHAR, label VARCHAR, figure DOUBLE)[] AS lines
    FROM patient_profiles WHERE main_prod IS NOT NULL
    GROUP BY main_prod
)
SELECT cluster_no, generate_subscripts(lines, 1)::INT AS line_no, main_prod, unnest(lines, recursive := true)
FROM clusters
