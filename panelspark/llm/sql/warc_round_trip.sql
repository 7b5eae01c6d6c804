with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
        sha256(coalesce(html, '')) as payload_digest,
        min(page_id) over (partition by coalesce(html, '')) as original
    from pages
), marked as (
    select *, payload_bytes >= 100 and page_id != original as is_revisit from payloads
)
select page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') as record_type, if(is_revisit, original, null) as refers_to
from marked
