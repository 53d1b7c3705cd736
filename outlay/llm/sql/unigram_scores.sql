-- The word unigram columns of `text_likelihoods`. A space stands for the end of a text.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text,
        -- CRC-32 of the id's digits, bit by bit.
        xor(4294967295, list_reduce(
            flatten([
                [(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)]
                FOR digit IN string_split(doc_id::VARCHAR, '')
            ]),
            lambda crc, incoming: xor(crc >> 1, xor(crc & 1, incoming) * 3988292384),
            4294967295
        )) AS checksum
    FROM documents
),
tokens AS (
    SELECT
        row_id,
        doc_id,
        coalesce(checksum % 7 = 2, false) AS held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts
),
counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
),
totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(uses) AS n_known,
    train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, train_tokens
