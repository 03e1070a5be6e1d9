-- The batches before the first gap.
SELECT batch_no FROM readable_batches QUALIFY batch_no = row_number() OVER (ORDER BY batch_no)
