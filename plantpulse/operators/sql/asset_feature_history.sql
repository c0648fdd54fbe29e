SELECT f.feature_id, i.inspection_id, i.inspect_date, f.rms, f.kurtosis, f.crest_factor, f.skewness,
       f.fft_peak_freq, f.spectral_entropy, f.band_energy_high
FROM inspections i JOIN feature_records f ON f.inspection_id = i.inspection_id
WHERE i.asset_id = 'A00-CMP-000001'
ORDER BY i.inspect_date, f.feature_id
