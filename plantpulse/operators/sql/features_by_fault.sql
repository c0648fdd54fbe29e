SELECT s.fault_type, count(*) AS n, avg(f.rms) AS avg_rms, avg(f.kurtosis) AS avg_kurtosis,
       avg(f.crest_factor) AS avg_crest_factor, avg(f.spectral_entropy) AS avg_spectral_entropy,
       avg(f.fft_peak_freq) AS avg_fft_peak_freq
FROM health_scores s
JOIN inspections i ON i.inspection_id = s.inspection_id
JOIN feature_records f ON f.inspection_id = s.inspection_id
GROUP BY s.fault_type ORDER BY s.fault_type NULLS FIRST
