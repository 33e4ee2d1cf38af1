SELECT * FROM sliced
