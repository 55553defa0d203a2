-- Path-C delivery dates from the running unshipped volume per vendor.
SELECT * FROM __VOLUME_PLAN__ WHERE restart_path = 'Restart C'
