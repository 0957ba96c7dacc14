SELECT * FROM vi
