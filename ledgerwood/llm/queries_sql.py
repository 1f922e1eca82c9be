"""DuckDB reference SQL for some of the corpus queries, used to compute expected test results."""

DECONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, place, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM worded JOIN sizes ON side = 'document' OR size = least(len(words), 10))
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.size)) AS word
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.side = 'document' AND item.side = 'item'
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
GROUP BY id"""

CHAT_CHECKSUMS = """
WITH joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role, text) AS turns,
        string_agg(if(role = 'assistant', concat(text), ''), '' ORDER BY turn, role, text)
            AS learned
    FROM conversations
    GROUP BY conv_id
)
SELECT
    conv_id, n_turns, sha256(turns) AS turns_sha256,
    length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined"""
