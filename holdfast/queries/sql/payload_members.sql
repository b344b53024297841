-- Every top-level member of every payload, as text and, where it spells one, as a number.
WITH members AS (
    SELECT event_id, member.key AS field_name, arg_max_null(member.value ->> '$', member.id) AS text
    FROM raw_customer_events, json_each(payload) AS member
    GROUP BY ALL
), spelled AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(text) AS DOUBLE) END AS number
    FROM members
)
SELECT event_id, field_name, text,
       CASE WHEN isfinite(number) THEN number END AS fractional,
       try_cast(trunc(number) AS INTEGER) AS whole
FROM spelled
