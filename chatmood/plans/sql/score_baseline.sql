SELECT file_name, line_no, baseline FROM scored
