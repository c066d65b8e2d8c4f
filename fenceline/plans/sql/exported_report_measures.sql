-- uses: block_rate, vpn_usage_kpis
SELECT * FROM block_rate JOIN vpn_usage_kpis USING (filter_id)
