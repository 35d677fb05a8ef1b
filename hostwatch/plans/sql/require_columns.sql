-- Every stored reading unchanged: the table has every column cleaning needs.
SELECT * FROM metrics
