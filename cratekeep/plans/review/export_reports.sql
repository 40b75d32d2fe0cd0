SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM review_flag_report
