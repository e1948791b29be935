SELECT * EXCLUDE (feed, total_distortion_micro) FROM all_runs WHERE feed = 'binance'
