SELECT * FROM clean_payers
