SELECT * FROM wide_dispensing
