-- Annual import and export limits per transmission corridor, direction kept.
SELECT model, reg_from, reg_to, reg_from || '-' || reg_to AS corridor,
       sum(value) FILTER (WHERE property = 'Import Limit') AS import_limit_mw,
       sum(value) FILTER (WHERE property = 'Export Limit') AS export_limit_mw
FROM fa WHERE object = 'lines' GROUP BY ALL
