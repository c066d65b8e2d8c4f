-- uses: upload_counts
SELECT object_key, source, 'raw/' || source || object_key[len('landing/'):] AS raw_key, record_count, issues_count
FROM upload_counts
WHERE starts_with(object_key, 'landing/')
