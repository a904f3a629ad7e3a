SELECT * FROM sample
