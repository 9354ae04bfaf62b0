-- Positive labels inside the warm-up.
-- uses: dataset_totals
SELECT 'Early Label Validation (Should be 0)' AS check_type, septic_in_warmup AS invalid_early_labels
FROM dataset_totals
