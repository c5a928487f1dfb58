SELECT * FROM document_versions WHERE is_current
