-- uses: team_records
SELECT *, wins || '-' || losses AS wl_record FROM team_records
