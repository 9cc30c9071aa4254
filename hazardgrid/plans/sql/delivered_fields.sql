-- Every delivered line with its fields and the header of its file.
WITH lines AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN is_header THEN ltrim(line_text, chr(65279)) ELSE line_text END AS content
    FROM delivery_lines
),
split AS (
    SELECT
        *,
        [
            nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM lines
)
SELECT
    line.file_name,
    NOT line.is_header AND trim(line.line_text, ' ') <> '' AS is_data,
    len(line.fields) AS line_fields,
    len(header.fields)::INTEGER AS header_fields,
    [
        list_position(header.fields, name) FOR name IN [
            '緯度', '經度', '當事者順位', '發生時間', '死亡受傷人數', '事故類別名稱', '天候名稱',
            '道路型態大類別名稱', '速限-第1當事者', '當事者事故發生時年齡', '發生月份',
            '肇因研判子類別名稱-主要', '處理單位名稱警局層'
        ]
    ] AS positions,
    [line.fields[p] FOR p IN positions] AS required,
    CASE WHEN line.file_name NOT LIKE '114年度%.csv' THEN 'ignored'
        WHEN list_count(positions) < 13 THEN 'missing_fields' ELSE 'read' END AS status
FROM split line JOIN split header ON header.file_name = line.file_name AND header.is_header
