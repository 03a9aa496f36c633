-- Every catalog row as stored.
SELECT * FROM detections
