"""Reading and writing tables: files, databases, web pages, appends and keyed loads."""
