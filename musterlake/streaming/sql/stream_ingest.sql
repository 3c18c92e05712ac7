SELECT * FROM employee_feed
