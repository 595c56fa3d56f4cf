SELECT * FROM file_actions
