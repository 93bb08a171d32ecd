-- uses: stockout_mix
SELECT * FROM stockout_mix
