-- uses: stream_restart
SELECT * FROM stream_restart
