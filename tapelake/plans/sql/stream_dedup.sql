SELECT * EXCLUDE (page_id, position, fetched_at), page_id FROM first_records
