-- uses: clean
SELECT * FROM kpis
