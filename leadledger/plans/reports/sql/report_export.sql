-- What is read back from the exported files is exactly the report.
SELECT * FROM ${cancellation_report}
