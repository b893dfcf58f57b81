SELECT * FROM hour_quotas
