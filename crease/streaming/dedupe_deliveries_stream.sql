-- each distinct ball row once
SELECT DISTINCT * FROM deliveries
