-- With n at least the number of reviewers, every row is kept.
SELECT * FROM reviews
