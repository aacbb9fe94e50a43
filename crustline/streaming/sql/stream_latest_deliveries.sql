-- The newest version of each order's delivery.
SELECT * FROM newest_updates
