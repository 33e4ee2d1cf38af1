SELECT * FROM clean_drugs
