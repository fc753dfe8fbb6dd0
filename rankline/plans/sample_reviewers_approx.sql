-- Reviewers whose seeded draw, as a fraction of 2^60, is below 0.1; all their rows.
SELECT * FROM reviews
WHERE ('0x' || substr(md5(concat_ws('|', '1234', 'reviewer-draw', reviewerID)), 1, 15))::BIGINT / 1152921504606846976.0 < 0.1
