-- reads: pivot_indicators
SELECT * FROM pivot_indicators WHERE period >= DATE '2015-09-15'
