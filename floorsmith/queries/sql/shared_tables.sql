-- Intermediate tables that the other statements build on.
WITH raw_reports AS NOT MATERIALIZED (
    SELECT 'floor_feedback' AS source, * FROM floor_feedback
    UNION ALL BY NAME SELECT 'new_feedback' AS source, * FROM new_feedback
    UNION ALL BY NAME SELECT 'floor_requests' AS source, * FROM floor_requests
),
converted AS NOT MATERIALIZED (
    SELECT source, delivered_at, nullif(adunit, '') AS adunit,
        CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') AND trim(date, ' ') >= '0001'
            THEN try_cast(date AS DATE) END AS date,
        try_cast(regexp_extract(COLUMNS(['day', 'hour', 'upr', 'yield', 'fill_rate']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0
    FROM raw_reports
),
-- Every report row, with null for each missing or malformed value.
parsed AS NOT MATERIALIZED (
    SELECT source, delivered_at, date, adunit,
        CASE WHEN day BETWEEN 0 AND 6 AND day = floor(day) THEN try_cast(day AS INT) END AS day,
        CASE WHEN hour BETWEEN 0 AND 23 AND hour = floor(hour) THEN try_cast(hour AS INT) END AS hour,
        CASE WHEN isfinite(upr) THEN upr END AS upr,
        CASE WHEN isfinite(yield) THEN yield END AS yield,
        CASE WHEN isfinite(fill_rate) THEN fill_rate END AS fill_rate
    FROM converted
),
well_formed AS NOT MATERIALIZED (
    SELECT * FROM parsed WHERE COLUMNS(* EXCLUDE (source, delivered_at)) IS NOT NULL
),
first_training_rows AS (
    SELECT date, adunit, (isodow(date) - 1)::INT AS day, hour, upr, yield, fill_rate
    FROM parsed
    WHERE source = 'floor_feedback' AND COLUMNS(* EXCLUDE (source, delivered_at, day)) IS NOT NULL
),
earlier_rows AS (
    SELECT DISTINCT * EXCLUDE (source, delivered_at) FROM well_formed WHERE source = 'floor_feedback'
),
new_rows AS (
    SELECT DISTINCT * EXCLUDE (source, delivered_at) FROM well_formed WHERE source = 'new_feedback'
),
all_rows AS (SELECT * FROM earlier_rows UNION SELECT * FROM new_rows),
request_rows AS (
    SELECT DISTINCT date, adunit, day, hour
    FROM parsed
    WHERE source = 'floor_requests' AND COLUMNS(['date', 'adunit', 'day', 'hour']) IS NOT NULL
),
-- The Dutch public holidays of 2022 and 2023.
calendar AS (
    SELECT unnest(dates)::DATE AS date, holiday
    FROM (VALUES
        ('New Year''s Day', ['2022-01-01', '2023-01-01']),
        ('Good Friday', ['2022-04-15', '2023-04-07']),
        ('Easter Sunday', ['2022-04-17', '2023-04-09']),
        ('Easter Monday', ['2022-04-18', '2023-04-10']),
        ('King''s Day', ['2022-04-27', '2023-04-27']),
        ('Liberation Day', ['2022-05-05', '2023-05-05']),
        ('Ascension Day', ['2022-05-26', '2023-05-18']),
        ('Whit Sunday', ['2022-06-05', '2023-05-28']),
        ('Whit Monday', ['2022-06-06', '2023-05-29']),
        ('Christmas Day', ['2022-12-25', '2023-12-25']),
        ('Boxing Day', ['2022-12-26', '2023-12-26'])
    ) AS holidays(holiday, dates)
),
paths AS (
    SELECT adunit, string_split(adunit, '/')[2:] AS pieces
    FROM (SELECT DISTINCT adunit FROM raw_reports WHERE adunit <> '')
),
-- The prefixes and positions are those recognised in short ad unit paths.
placements AS (
    SELECT adunit, pieces, len(pieces)::INT AS segments,
        CASE WHEN len(pieces) NOT BETWEEN 2 AND 5 THEN NULL
            WHEN len(pieces) = 5 OR regexp_matches(pieces[-2], '^(AA|AT|BT)') THEN pieces[-2]
            ELSE 'not_available' END AS page_text,
        CASE WHEN len(pieces) NOT BETWEEN 2 AND 5 THEN NULL
            WHEN len(pieces) = 5 OR regexp_full_match(pieces[-1], '\w+') AND lower(pieces[-1]) IN (
                'belly', 'bot', 'bottom', 'feed', 'gallery', 'header', 'img', 'left', 'map', 'mid',
                'partnership', 'right', 'right1', 'top') THEN pieces[-1]
            ELSE 'not_available' END AS position_text
    FROM paths
),
coming_rows AS (
    SELECT last_date + ahead::INT AS date, adunit, (isodow(date) - 1)::INT AS day, hour::INT AS hour
    FROM (SELECT DISTINCT adunit, max(date) OVER () AS last_date FROM request_rows),
        range(1, 8) AS days(ahead), range(24) AS hours(hour)
),
-- Clean rows of every kind, with their features, reward and cost.
encoded AS (
    SELECT r.*, (holiday IS NOT NULL)::INT AS is_holiday,
        (r.day = 6)::INT AS is_weekend, page_text, position_text,
        coalesce(p.code, -1) AS page_type, coalesce(a.code, -1) AS ad_position,
        [day, hour, is_holiday, is_weekend, page_type, ad_position] AS codes,
        yield * fill_rate AS reward, 0 - round_even(reward * 10000, 0) AS cost_units,
        cost_units / 10000 AS cost
    FROM (
        SELECT 'earlier' AS kind, * FROM earlier_rows
        UNION ALL BY NAME SELECT 'new' AS kind, * FROM new_rows
        UNION ALL BY NAME SELECT 'request' AS kind, * FROM request_rows
        UNION ALL BY NAME SELECT 'coming' AS kind, * FROM coming_rows
    ) AS r
    JOIN placements USING (adunit)
    LEFT JOIN calendar USING (date)
    LEFT JOIN feature_vocab AS p ON p.feature = 'page_type' AND p.value = page_text
    LEFT JOIN feature_vocab AS a ON a.feature = 'ad_position' AND a.value = position_text
),
training AS (
    SELECT *, dense_rank() OVER (ORDER BY upr) - 1 AS action,
        count(*) OVER (PARTITION BY adunit, day, hour, is_holiday, upr) AS action_rows,
        count(*) OVER (PARTITION BY adunit, day, hour, is_holiday) AS context_rows,
        action_rows / context_rows AS action_probability
    FROM encoded WHERE kind = 'earlier'
),
combinations AS (
    SELECT row_number() OVER () AS combination, codes FROM (SELECT DISTINCT codes FROM encoded)
),
weight_sums AS (
    SELECT combination, action, sum(weight) AS total
    FROM (
        SELECT combination, unnest([0] || codes) AS code, unnest(['intercept', 'day', 'hour',
            'is_holiday', 'is_weekend', 'page_type', 'ad_position']) AS feature
        FROM combinations
    )
    JOIN policy_weights USING (feature, code)
    WHERE isfinite(weight) AND code <> -1
    GROUP BY ALL
),
-- The stored policy's score for every action and combination of codes.
scores AS (
    SELECT codes, v.action, v.upr, round(coalesce(total, 0), 9) + 0 AS score,
        row_number() OVER (PARTITION BY c.combination ORDER BY score, v.action)::INT AS place
    FROM combinations AS c
    JOIN action_vocab AS v ON true
    LEFT JOIN weight_sums AS s ON s.combination = c.combination AND s.action = v.action
),
picks AS (
    SELECT codes, action AS picked_action, upr AS pick, score AS predicted_cost
    FROM scores WHERE place = 1
),
priced AS (SELECT * FROM encoded LEFT JOIN picks USING (codes) WHERE kind = 'request'),
slots AS (
    SELECT adunit, day, hour, min(is_holiday) AS is_holiday, arg_min(pick, is_holiday) AS upr,
        min(date) AS first_date, max(date) AS last_date
    FROM priced GROUP BY ALL
),
daily_floors AS (SELECT adunit, day, list(upr ORDER BY hour) AS floors FROM slots GROUP BY ALL),
-- What the outside learner answered for each clean request.
replies AS (
    SELECT action, probability, adunit,
        CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(date AS DATE) END AS date,
        try_cast(regexp_extract(COLUMNS(['day', 'hour']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0
    FROM outside_predictions
),
answers AS (
    SELECT date, adunit, day, hour, choices, action AS outside_action, upr AS outside_upr
    FROM (
        SELECT r.*, count(DISTINCT p.action) AS choices,
            CASE WHEN choices = 1 THEN max(p.action) END AS action
        FROM request_rows AS r LEFT JOIN replies AS p USING (date, adunit, day, hour)
        GROUP BY r.date, r.adunit, r.day, r.hour
    ) LEFT JOIN action_vocab USING (action)
),
-- Every finite entry of every published schedule, by position.
schedule_entries AS (
    SELECT * FROM (
        SELECT schedule_id, day, unnest(range(len(hours)))::INT AS hour, unnest(hours) AS upr
        FROM (
            SELECT schedule_id, unnest(range(len(floors)))::INT AS day, unnest(floors) AS hours
            FROM published_schedules
        )
    ) WHERE isfinite(upr)
),
-- Every line of every export; its fields are null if it is misquoted.
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM (
        SELECT file_name, unnest(range(1, len(texts) + 1))::INT AS line_no, unnest(texts) AS text
        FROM (
            SELECT file_name,
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
            FROM feedback_files
        )
    )
),
headers AS (
    SELECT file_name, CASE WHEN text <> '' THEN fields END AS names,
        coalesce(list_sort(list_filter(names, lambda name: name IN wanted)) = wanted, false)
            AS header_ok
    FROM split_lines,
        (SELECT ['adunit', 'date', 'day', 'fill_rate', 'hour', 'upr', 'yield'] AS wanted)
    WHERE line_no = 1
),
bound_lines AS (
    SELECT file_name, line_no, header_ok,
        CASE WHEN header_ok AND len(fields) = len(names) THEN fields END AS usable,
        usable[list_position(names, 'date')] AS date,
        usable[list_position(names, 'adunit')] AS adunit,
        usable[list_position(names, 'day')] AS day,
        usable[list_position(names, 'hour')] AS hour,
        usable[list_position(names, 'upr')] AS upr,
        usable[list_position(names, 'yield')] AS yield,
        usable[list_position(names, 'fill_rate')] AS fill_rate
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND text <> ''
),
parsed_lines AS (
    SELECT * REPLACE (
        CASE WHEN day BETWEEN 0 AND 6 AND day = floor(day) THEN try_cast(day AS INT) END AS day,
        CASE WHEN hour BETWEEN 0 AND 23 AND hour = floor(hour) THEN try_cast(hour AS INT) END AS hour,
        CASE WHEN isfinite(upr) THEN upr END AS upr,
        CASE WHEN isfinite(yield) THEN yield END AS yield,
        CASE WHEN isfinite(fill_rate) THEN fill_rate END AS fill_rate)
    FROM (
        SELECT file_name, line_no, header_ok, usable, nullif(adunit, '') AS adunit,
            CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') AND trim(date, ' ') >= '0001'
                THEN try_cast(date AS DATE) END AS date,
            try_cast(regexp_extract(COLUMNS(['day', 'hour', 'upr', 'yield', 'fill_rate']),
                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0
        FROM bound_lines
    )
),
export_lines AS (
    SELECT file_name, line_no,
        CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN usable IS NULL THEN 'bad_line'
            WHEN date IS NULL OR adunit IS NULL OR day IS NULL OR hour IS NULL OR upr IS NULL
                OR yield IS NULL OR fill_rate IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status,
        date, adunit, day, hour, upr, yield, fill_rate
    FROM parsed_lines
)
