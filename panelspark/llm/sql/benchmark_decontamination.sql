with texts as (
    select 'document' as side, doc_id as id, text from documents
    union all
    select 'item', item_id, text from benchmark
), split as (
    select side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), items as (
    select id, words, least(len(words), 10) as width from split where side = 'item' and len(words) > 0
), item_windows as (
    select id as item_id,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            for i in range(1, len(words) - width + 2)]) as passage
    from items
), document_windows as (
    select id as doc_id, width, unnest(range(1, len(words) - width + 2)) as start,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            for i in range(1, len(words) - width + 2)]) as passage
    from split, (select distinct width from items)
    where side = 'document'
), hits as (
    select doc_id, item_id::varchar as item, unnest(range(start, start + width)) as word
    from document_windows join item_windows using (passage)
), per_document as (
    select doc_id, count(distinct word) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as items
    from hits group by doc_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items, sha256(coalesce(items, '')) as items_sha256,
    per_document.doc_id is not null as contaminated
from split left join per_document on id = per_document.doc_id
where side = 'document'
