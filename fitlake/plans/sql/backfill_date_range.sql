-- uses: clean
SELECT * FROM kpis WHERE ActivityDate BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
