SELECT exported_at::DATE AS export_day, count(*) AS n_rows,
       count(*) FILTER (coalesce(lower(trim(id, {{white_space}})), '')
                        IN ('', 'nan', 'n/a', 'null', 'none')) AS no_id,
       count(*) FILTER (coalesce(lower(trim(lyrics, {{white_space}})), '')
                        IN ('', 'nan', 'n/a', 'null', 'none')) AS no_lyrics,
       count(*) - count(year) AS no_year,
       count(*) - count(streams_1month) AS no_streams,
       count(*) FILTER (list_bool_or([
           coalesce(isnan(cell), true)
           FOR cell IN [bpm, rolloff, flux, rms, flatness, spectral_complexity, pitch, loudness]
       ])) AS no_audio
FROM raw_tracks
GROUP BY export_day
