"""Jobs on ``patient_profiles``, a table of numeric features with one interview per patient."""
