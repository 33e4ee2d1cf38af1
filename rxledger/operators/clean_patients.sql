SELECT * FROM clean_patients
