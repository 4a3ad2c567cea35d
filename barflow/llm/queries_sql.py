"""DuckDB reference queries for the corpus operations that can be expressed in SQL."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

# The license scan columns derived from the three base phrases.
BASE_LICENSE_PHRASES = f"""
    with worded as (select doc_id, {_WORDS_SQL} as words from documents),
    places as (
        select doc_id, unnest(range(len(words))) as start, unnest(list_transform(range(len(words)), lambda i: case
            when words[i + 1:i + 2] = ['cc', 'by'] then 'cc-by'
            when words[i + 1:i + 3] = ['general', 'public', 'license'] then 'gpl'
            when words[i + 1:i + 3] = ['all', 'rights', 'reserved'] then 'reserved' end)) as label
        from worded)
    select doc_id, n_words, count(label) as n_base, min(start) as first_word, max(start) as last_word,
        coalesce(string_agg(distinct label, ',' order by label), '') as base_labels
    from (select doc_id, len(words) as n_words from worded)
    left join (from places where label is not null) using (doc_id)
    group by doc_id, n_words
"""

BENCHMARK_OVERLAP = f"""
    with worded as (select doc_id, {_WORDS_SQL} as words from documents),
    items as (select item_id::varchar as item_id, {_WORDS_SQL} as words, least(len(words), 10) as size from benchmark),
    windows as (
        select item_id, size, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) as phrase
        from items where size > 0),
    places as (
        select doc_id, size, unnest(range(len(words) - size + 1)) as start, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) as phrase
        from worded, (select distinct size from windows)),
    hits as (
        select doc_id, item_id, unnest(range(start, start + size)) as word
        from places join windows using (size, phrase))
    select doc_id, n_words, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        sha256(coalesce(string_agg(distinct item_id, ',' order by item_id), '')) as items_sha256,
        count(word) > 0 as contaminated
    from (select doc_id, len(words) as n_words from worded) left join hits using (doc_id)
    group by doc_id, n_words
"""

NEAREST_VECTORS = """
    with vectors as (
        select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as weights
        from embeddings where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
    scores as (
        select q.vec_id as query_id, v.vec_id, list_inner_product(q.weights, v.weights)::bigint as score
        from vectors q join vectors v on q.vec_id != v.vec_id where q.vec_id % 50 = 0)
    select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
    from scores qualify rank <= 5
"""

RANKED_DOCUMENTS = f"""
    with occurrences as (select doc_id, unnest({_WORDS_SQL}) as term from documents),
    lengths as (select doc_id, count(*) as n from occurrences group by doc_id),
    corpus as (select count(*) as documents, sum(n)::bigint as terms from lengths),
    postings as (select doc_id, term, count(*) as tf from occurrences group by doc_id, term),
    weights as (
        select term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::bigint as w
        from postings, corpus group by term, documents),
    norms as (select doc_id, 75 + 25 * n * documents // terms as m from lengths, corpus),
    scores as (
        select item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::bigint as score
        from (select item_id, unnest({_WORDS_SQL}) as term from benchmark)
        join postings using (term) join weights using (term) join norms using (doc_id)
        group by item_id, doc_id having score > 0)
    select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
    from scores qualify rank <= 20
"""

# The integer columns of the whitened embeddings. Assumes equal-length vectors that span at least 32 dimensions.
EMBEDDING_DEVIATIONS = """
    with entries as (
        select vec_id, generate_subscripts(embedding, 1) as dimension,
            floor(64 * unnest(embedding)::double)::bigint + 1000000 as x
        from embeddings where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
    totals as (select dimension, count(*) as n, sum(x) as total from entries group by dimension)
    select vec_id, unnest(range(1, 33))::int as component, n, deviation from (
        select vec_id, n, sum((n * x - total) * (n * x - total))::bigint as deviation
        from entries join totals using (dimension) group by vec_id, n)
"""

DEDUPLICATED_LINES = r"""
    with split as (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents),
    lines as (
        select *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as bare
        from (select doc_id, generate_subscripts(parts, 1) as position, unnest(parts) as line from split)),
    common as (
        select bare, true as dropped from lines where bare <> '' group by bare having count(distinct doc_id) >= 10)
    select doc_id, count(*) as n_lines, count(dropped) as n_dropped,
        sha256(coalesce(string_agg(line, chr(10) order by position) filter (dropped is null), '')) as kept_sha256
    from lines left join common using (bare) group by doc_id
"""
