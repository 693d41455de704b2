SELECT file_name, line_no, label, confidence, sentiment FROM scored
