"""Plain SQL statements of what some jobs return, over the input tables
registered as views under their own names.  They serve as independent
checks of the DataFrame jobs of the same name."""

# Replayed index documents: groups of equal content with the first written copy.
INDEX_DUPLICATES_SQL = """
select user_id, creative_id, country, ts, count(*) as copies,
       arg_min(doc_id, (indexed_at, doc_id)) as kept_doc_id
from index_docs
group by user_id, creative_id, country, ts
having count(*) >= 2
"""

# The index with replayed copies removed, keeping the first written copy.
INDEX_COMPACT_SQL = """
select doc_id, user_id, creative_id, country, ts, indexed_at
from (
  select *, row_number() over (partition by user_id, creative_id, country, ts
                               order by indexed_at, doc_id) as rn
  from index_docs
) where rn = 1
"""

# Offset ranges, counts and broker-time ranges per topic partition.
PARTITION_OFFSETS_SQL = """
with r as (
  select distinct 'click' as feed, partition, "offset", value is null as tomb, "timestamp" from click_records
  union all
  select distinct 'gateway', partition, "offset", value is null, "timestamp" from gateway_records
)
select feed, partition, count(*) as records, count(*) filter (where tomb) as null_values,
       min("offset") as min_offset, max("offset") as max_offset,
       min("timestamp") as first_time, max("timestamp") as last_time
from r group by feed, partition
"""

# Records that repeat an earlier record's exact payload at a new offset.
RETRY_COPIES_SQL = """
with r as (
  select distinct 'click' as feed, partition, "offset", value, "timestamp" from click_records where value is not null
  union all
  select distinct 'gateway', partition, "offset", value, "timestamp" from gateway_records where value is not null
), g as (
  select *, first_value(partition) over w as first_partition, first_value("offset") over w as first_offset
  from r window w as (partition by feed, value order by "timestamp", partition, "offset")
)
select feed, partition, "offset", first_partition, first_offset from g
where partition <> first_partition or "offset" <> first_offset
"""

# Every distinct click record (no start offsets given).
TOPIC_READ_FROM_OFFSETS_SQL = """
select distinct partition, "offset", key, value, "timestamp" from click_records
"""

ORACLES = {
    "index_duplicates": INDEX_DUPLICATES_SQL,
    "index_compact": INDEX_COMPACT_SQL,
    "partition_offsets": PARTITION_OFFSETS_SQL,
    "retry_copies": RETRY_COPIES_SQL,
    "topic_read_from_offsets": TOPIC_READ_FROM_OFFSETS_SQL,
}
