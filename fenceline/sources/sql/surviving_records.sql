-- The firewall records once re-uploads have replaced their files.
-- uses: versioned_records
FROM versioned_records WHERE survives
