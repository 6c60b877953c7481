"""Declared schemas of the input tables, keyed by table name."""

_RECORD_COLUMNS = (
    "path string, ordinal int, crawl string, rec_type string, target_uri string,"
    " warc_date timestamp, content_type string"
)
_ANNOTATIONS_TYPE = "array<struct<result: string, metadata: map<string, string>>>"

SCHEMAS = {
    "crawl_index": (
        "url string, url_host_name string, url_host_tld string, fetch_time timestamp,"
        " fetch_status int, content_mime_type string, content_languages string,"
        " warc_filename string, warc_record_offset int, warc_record_length int,"
        " warc_segment string, crawl string, subset string"
    ),
    "wet_records": f"{_RECORD_COLUMNS}, payload binary",
    "wat_records": f"{_RECORD_COLUMNS}, payload string",
    "archive_files": "path string, crawl string, stored_at timestamp, content binary",
    "emotion_annotations": (
        "annotation_id bigint, url string, annotated_at timestamp,"
        f" document {_ANNOTATIONS_TYPE}, pred_class {_ANNOTATIONS_TYPE}"
    ),
    "crawl_list": "crawl string, started_at timestamp, ended_at timestamp",
    "topic_rules": (
        "topic string, tlds array<string>, url_terms array<string>, text_terms array<string>"
    ),
    "stop_words": "word string",
    "emotion_lexicon": "term string, emotion string",
}
