SELECT * FROM clean_prescribers
