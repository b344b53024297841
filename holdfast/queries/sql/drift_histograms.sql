SELECT series AS feature, period, bin_no, lower_edge, row_count, share FROM {{monitored_bins}}
