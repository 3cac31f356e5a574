-- uses: headline_kpis
FROM headline_kpis
