-- Relations that several definitions use. They continue a WITH clause that calls the log lines `lines`.
pieces AS (
  SELECT file_name, line_no, string_split(line, ' ') AS p
  FROM (SELECT *, regexp_replace(raw_line, '\r', '') AS line FROM lines)
  WHERE line <> ''
),
fields AS (
  SELECT file_name, line_no,
    replace(p[1], '[', '') AS log_date,
    replace(p[2], ']', '') AS log_time,
    replace(p[3], '#', '') AS channel,
    replace(p[4], ':', '') AS user_name,
    CASE WHEN len(p) > 4 THEN array_to_string(p[5:], ' ') END AS message
  FROM pieces
),

-- DuckDB has no SHA-224, so it is spelled out here after FIPS 180-4. Multiplying a 32-bit word by
-- `twice` puts two copies side by side, which turns a shift into a rotation.
sha_constants AS (
  SELECT 4294967296::UBIGINT AS word, 4294967297::UBIGINT AS twice,
    list(floor(cbrt(n) % 1 * 4294967296)::UBIGINT ORDER BY n) AS k,
    ['0xc1059ed8', '0x367cd507', '0x3070dd17', '0xf70e5939',
     '0xffc00b31', '0x68581511', '0x64f98fa7', '0xbefa4fa4']::UBIGINT[] AS initial
  FROM range(2, 312) AS numbers(n)
  WHERE len([d FOR d IN range(2, n) IF n % d = 0]) = 0
),
sha_padded AS (
  SELECT user_name,
    hex(encode(user_name)) || '80' || repeat('00', (119 - strlen(user_name) % 64) % 64)
      || printf('%016x', 8 * strlen(user_name)) AS padded
  FROM (SELECT DISTINCT user_name FROM fields WHERE user_name IS NOT NULL)
),
sha_schedules AS MATERIALIZED (
  SELECT user_name, [
    list_reduce([[]::UBIGINT[] FOR i IN range(48)], lambda w, unused: list_append(w, (w[-16] + w[-7]
      + xor(xor(w[-15] * twice >> 7, w[-15] * twice >> 18), w[-15] >> 3) % word
      + xor(xor(w[-2] * twice >> 17, w[-2] * twice >> 19), w[-2] >> 10) % word) % word),
      [('0x' || substr(padded, start + 8 * i, 8))::UBIGINT FOR i IN range(16)])
    FOR start IN range(1, length(padded), 128)] AS schedules
  FROM sha_padded, sha_constants
),
sha_states AS (
  SELECT user_name, list_reduce(schedules, lambda h, w: list_transform(
    list_reduce([[k[i] + w[i]] FOR i IN range(1, 65)], lambda v, x: [
      [(t + xor(xor(v[1] * twice >> 2, v[1] * twice >> 13), v[1] * twice >> 22) % word
          + xor(xor(v[1] & v[2], v[1] & v[3]), v[2] & v[3])) % word,
       v[1], v[2], v[3], (v[4] + t) % word, v[5], v[6], v[7]]
      FOR t IN [v[8] + x[1] + xor(v[7], v[5] & xor(v[6], v[7]))
        + xor(xor(v[5] * twice >> 6, v[5] * twice >> 11), v[5] * twice >> 25) % word]][1], h),
    lambda part, i: (part + h[i]) % word), initial) AS state
  FROM sha_schedules, sha_constants
),
digests AS (
  SELECT user_name, array_to_string([printf('%08x', part::BIGINT) FOR part IN state[1:7]], '') AS user_hash
  FROM sha_states
),

parsed AS (
  SELECT file_name, line_no, log_date, log_time, channel, user_hash, message
  FROM fields LEFT JOIN digests USING (user_name)
),
messages AS (
  SELECT *,
    CASE WHEN regexp_full_match(log_date || ' ' || log_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND log_date NOT LIKE '0000%'
      THEN try_cast(log_date || ' ' || log_time AS TIMESTAMP) END AS sent_at
  FROM parsed
  WHERE message IS NOT NULL
),

metadata AS (
  SELECT lower(nullif(channel, '')) AS channel,
    [x FOR x IN [try_cast(regexp_extract(COLUMNS('watchtime|stream_minutes|.*_viewers|followers'),
      '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)] IF isfinite(x)][1] AS '\0',
    nullif(mature, '') AS mature, nullif(lang, '') AS lang
  FROM channel_metadata
),
list_literals AS (
  SELECT nullif(channel, '') AS channel,
    regexp_extract_all(emotelist, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'$$) AS quoted,
    regexp_replace(emotelist, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'$$, '""', 'g') AS outline
  FROM emote_lists
),
list_rows AS (
  SELECT channel, emotes, coalesce(regexp_full_match(outline, '\s*\[\s*""(\s*,\s*"")*\s*\]\s*')
    AND list_count(emotes) = len(emotes), false) AS usable
  FROM (
    -- Each entry is rewritten as a JSON string, which is null if it has an escape that JSON lacks.
    SELECT *, [try(('"' || coalesce(array_to_string([
        CASE c WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE c END
        FOR c IN regexp_extract_all(entry[2:-2], '(?s)\\.|.')], ''), '') || '"')::JSON ->> '$')
      FOR entry IN quoted] AS emotes
    FROM list_literals
  )
),
usable_lists AS MATERIALIZED (
  SELECT row_number() OVER () AS list_no, channel, emotes, len(emotes)::INT AS emote_count
  FROM list_rows
  WHERE usable
),
list_entries AS (
  SELECT DISTINCT * FROM (SELECT list_no, channel, unnest(emotes) AS emote FROM usable_lists) WHERE emote <> ''
),

texts AS (
  SELECT message FROM fields WHERE message IS NOT NULL
  UNION SELECT split_part(message, ' ', 1) FROM fields WHERE message IS NOT NULL
  UNION SELECT emote FROM list_entries
  UNION SELECT message FROM labeled_messages WHERE message IS NOT NULL
),
text_weights AS (
  SELECT message, sum(weight) AS z
  FROM (SELECT message, lower(unnest(regexp_extract_all(message, '[A-Za-z]+'))) AS word FROM texts)
  JOIN model_weights USING (word)
  GROUP BY message
),
text_scores AS (
  SELECT message,
    CASE WHEN z < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END AS label,
    (1 / (1 + exp(-abs(coalesce(z, 0)::DOUBLE) / 1000)))::FLOAT AS confidence,
    CASE WHEN z < 0 THEN -confidence ELSE confidence END AS sentiment,
    (2 * (('0x' || md5('7:' || message)[1:8])::BIGINT / 4294967296::DOUBLE) - 1)::FLOAT AS baseline
  FROM texts LEFT JOIN text_weights USING (message)
),
scored AS (FROM messages JOIN text_scores USING (message)),

tokens AS (
  FROM (SELECT *, unnest(list_distinct(string_split(message, ' '))) AS emote FROM scored) WHERE emote <> ''
),
matches AS (FROM tokens JOIN list_entries USING (channel, emote)),
held AS (SELECT DISTINCT * EXCLUDE (list_no) FROM matches),

channel_stats AS (
  SELECT channel, avg(sentiment) AS avg_sentiment, count(*) AS total_messages,
    count(DISTINCT user_hash) AS total_chatters
  FROM scored
  GROUP BY channel
),
user_stats AS (
  SELECT user_hash, avg(sentiment) AS avg_sentiment, count(*) AS total_messages,
    count(DISTINCT message) AS uniq_messages, uniq_messages / total_messages AS uniqueness
  FROM scored
  GROUP BY user_hash
),
emote_sentiment AS (
  SELECT emote, avg(matches.sentiment) AS avg_sentiment, count(*) AS n_messages,
    any_value(names.sentiment) AS name_sentiment
  FROM matches JOIN text_scores AS names ON names.message = emote
  GROUP BY emote
),
populations(population) AS (VALUES ('sample'), ('all')),
population_users AS (
  FROM populations, user_stats
  WHERE population = 'all' OR ('0x' || md5('7:' || user_hash)[1:8])::BIGINT / 4294967296::DOUBLE < 0.1
),
boxes AS (
  SELECT population, quantile_cont(total_messages::DOUBLE, 0.25) AS q1,
    quantile_cont(total_messages::DOUBLE, 0.5) AS median, quantile_cont(total_messages::DOUBLE, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
  FROM populations LEFT JOIN population_users USING (population)
  GROUP BY population
),
audience_profile AS (
  SELECT channel, avg_sentiment, total_chatters, average_viewers, watchtime, emote_count
  FROM channel_stats JOIN metadata USING (channel) JOIN usable_lists USING (channel)
),
bins AS (
  SELECT bin::INT AS bin, -0.2::DOUBLE + bin * 0.008::DOUBLE AS bin_lo,
    CASE bin WHEN 49 THEN 0.2::DOUBLE ELSE -0.2::DOUBLE + (bin + 1) * 0.008::DOUBLE END AS bin_hi
  FROM range(50) AS numbers(bin)
)
