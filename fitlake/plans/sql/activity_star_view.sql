-- uses: star
SELECT * FROM star_view
