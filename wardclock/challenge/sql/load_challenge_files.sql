-- The accepted lines of the challenge's files, typed.
WITH split_files AS (
    SELECT file_name, site,
           [if(ends_with(l, chr(13)), l[:-2], l) FOR l IN string_split(file_text, chr(10))] AS lines
    FROM challenge_files
), split_lines AS (
    SELECT file_name, site, generate_subscripts(lines, 1)::INTEGER AS line_no,
           string_split(unnest(lines), '|') AS fields
    FROM split_files
    WHERE lines[1] = 'HR|O2Sat|Temp|SBP|MAP|DBP|Resp|EtCO2|BaseExcess|HCO3|FiO2|pH|PaCO2|SaO2|AST|BUN|Alkalinephos|'
        || 'Calcium|Chloride|Creatinine|Bilirubin_direct|Glucose|Lactate|Magnesium|Phosphate|Potassium|'
        || 'Bilirubin_total|TroponinI|Hct|Hgb|PTT|WBC|Fibrinogen|Platelets|Age|Gender|Unit1|Unit2|HospAdmTime|'
        || 'ICULOS|SepsisLabel'
), accepted AS (
    SELECT *, [try_cast(nullif(f, 'NaN') AS DOUBLE) FOR f IN fields] AS v
    FROM split_lines
    WHERE len(fields) = 41 AND fields[41] IN ('0', '1')
      AND list_bool_and([regexp_full_match(f, 'NaN|-?[0-9]+([.][0-9]+)?') FOR f IN fields])
)
SELECT file_name, line_no, site,
       v[1] AS hr, v[2] AS o2sat, v[3] AS temp, v[4] AS sbp, v[5] AS "map", v[6] AS dbp, v[7] AS resp,
       v[8] AS etco2, v[9] AS baseexcess, v[10] AS hco3, v[11] AS fio2, v[12] AS ph, v[13] AS paco2,
       v[14] AS sao2, v[15] AS ast, v[16] AS bun, v[17] AS alkalinephos, v[18] AS calcium,
       v[19] AS chloride, v[20] AS creatinine, v[21] AS bilirubin_direct, v[22] AS glucose,
       v[23] AS lactate, v[24] AS magnesium, v[25] AS phosphate, v[26] AS potassium,
       v[27] AS bilirubin_total, v[28] AS troponini, v[29] AS hct, v[30] AS hgb, v[31] AS ptt, v[32] AS wbc,
       v[33] AS fibrinogen, v[34] AS platelets, v[35] AS age, v[36] AS gender, v[37] AS unit1,
       v[38] AS unit2, v[39] AS hospadmtime, v[40] AS iculos, v[41]::INTEGER AS sepsislabel
FROM accepted
