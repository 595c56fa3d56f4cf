SELECT * FROM file_reports
