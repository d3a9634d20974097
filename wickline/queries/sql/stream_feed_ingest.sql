-- uses: timed_feed_lines
SELECT file_id, line_no, symbol, ts, open, high, low, close, volume FROM timed_feed_lines WHERE n_bad_numbers = 0
