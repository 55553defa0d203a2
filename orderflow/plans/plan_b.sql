-- Path-B delivery dates from the running unshipped volume of the path.
SELECT * FROM __VOLUME_PLAN__ WHERE restart_path = 'Restart B'
