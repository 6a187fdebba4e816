SELECT * FROM traded_hours
