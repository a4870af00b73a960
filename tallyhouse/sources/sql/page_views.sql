-- with: log_records
SELECT * FROM log_records WHERE is_view
