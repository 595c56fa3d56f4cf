SELECT name FROM file_users
