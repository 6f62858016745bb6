SELECT file_name, line_no, client_ip, ip_num, area, isp FROM accepted
