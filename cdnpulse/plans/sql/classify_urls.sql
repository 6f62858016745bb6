SELECT file_name, line_no, url, ext, is_page, is_image FROM accepted
