"""Explicit schemas for the input tables. Schema inference is not used."""

TABLE_SCHEMAS = {
    "countries": "country string, country_ord int, latitude double, longitude double",
    "lexicon": "token_id bigint, token string, weight int, stop_word boolean",
    "product_requests": (
        "request_id bigint, product_name string, default_product string, "
        "requested_at timestamp_ntz, status string, finished_at timestamp_ntz"
    ),
    "videos": "video_id string, title string, latitude double, longitude double, relevance double",
    "search_responses": (
        "response_id bigint, product string, country string, fetched_at timestamp_ntz, body string"
    ),
    "comment_pages": (
        "fetch_id bigint, video_id string, page_no int, page_token string, "
        "fetched_at timestamp_ntz, body string, error string"
    ),
    "topic_records": (
        "partition_no int, record_offset bigint, sent_at timestamp_ntz, "
        "record_key binary, record_value binary"
    ),
    "stored_comments": (
        "product string, seq bigint, text string, country string, updated_at string, sentiment int"
    ),
    "labelled_reviews": "review_id bigint, polarity int, recommendations string, reviews string",
    "model_io": (
        "row_id bigint, model_name string, epoch_no int, input_ids array<bigint>, "
        "logits array<float>, label int"
    ),
    "category_urls": "site string, category string, url string",
    "catalog_pages": (
        "save_id bigint, url string, site string, fetched_at timestamp_ntz, html string"
    ),
}
