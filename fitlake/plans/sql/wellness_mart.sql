-- uses: mart
SELECT * FROM mart
