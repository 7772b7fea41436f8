-- uses: legs_in_utc
SELECT leg_id, std, etd, atd, off_time, out_time, down_time, on_time, sta, eta, ata FROM legs_in_utc
